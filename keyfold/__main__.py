"""Run any bundled query or job: ``python -m keyfold NAME --input DATA_DIR --output FOLDER``."""

from collections.abc import Sequence

from keyfold.catalog import get_all_queries
from keyfold.cli import run_multi_query_cli


def main(argv: Sequence[str] | None = None) -> None:
    run_multi_query_cli(get_all_queries(), "keyfold", argv)


if __name__ == "__main__":
    main()
