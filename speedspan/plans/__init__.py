"""Ready-to-run plans over a data directory, each a function ``(spark, data_dir) -> DataFrame``.

Plans that write output also take ``work_dir``. Rerunning with the same directory resumes or safely
repeats the run; if it is omitted, a new directory under ``spark.checkpoint.dir`` is used.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans by name, discovered from the public functions of this package's modules."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if not module_info.ispkg
    )
    modules = map(importlib.import_module, module_names)
    return {
        name: plan
        for module in modules
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
