"""Entry point for ``python -m speedspan`` and ``spark-submit``."""

import sys

from speedspan.cli import main

sys.exit(main())
