"""End-to-end jobs, one module per source domain.

Each job exists twice: as a pure ``DataFrame -> DataFrame`` transform that batch and
streaming callers share, and as ``run_<name>(spark, tables_dir, ...)``, which reads the landed
tables from ``tables_dir``, performs the job's writes and returns the published table.
Reference SQL for a job, where its result can be stated in SQL, sits beside it as a
``*_SQL`` constant over views named after the landed tables.
"""
