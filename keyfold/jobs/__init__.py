"""Jobs that read tables from one location and write their results to another.

Each module is a standalone entry point: ``python -m keyfold.jobs.<name> --input DATA_DIR --output FOLDER``. When called
as a function without ``output``, a job writes to a new subdirectory of the shared checkpoint directory.
"""
