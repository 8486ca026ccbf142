"""Jobs per domain. Each job reads its input tables from a folder, builds its
result with operators, writes what it must (model tables, keyed raw tables,
logs, quarantine) under the session's shared folder and returns its result."""
