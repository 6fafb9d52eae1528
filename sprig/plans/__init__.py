"""Jobs over the project's tables, each a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding one Parquet table per name
(``<tables_dir>/<name>.parquet``). Jobs that store results take a fresh folder
under the session's checkpoint folder (see ``sprig.workspace``); the command-line
entries take explicit paths instead.
"""
