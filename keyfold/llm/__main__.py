"""Run any corpus query: ``python -m keyfold.llm NAME --input DATA_DIR --output FOLDER``."""

from keyfold.catalog import discover_queries
from keyfold.cli import run_multi_query_cli
from keyfold.llm import queries

if __name__ == "__main__":
    run_multi_query_cli(discover_queries(queries), "keyfold.llm")
