SELECT * FROM volume_entries
