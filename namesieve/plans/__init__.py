"""Batch jobs and reports.

Each public function that takes ``(spark, data_dir)`` runs one job or report against
`namesieve.sources.tables.Tables`. For jobs that modify a stored table, this entry point runs on a
copy; the underlying functions accept the real table. A ``.sql`` file of the same name next to the
code defines the expected result in plain SQL (see `namesieve.definitions`).
"""
