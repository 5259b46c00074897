"""CLI entry point for the corpus queries: ``python -m vialflow.llm QUERY DATA_DIR [options]``."""

from vialflow.catalog import get_area_queries
from vialflow.cli import main

if __name__ == "__main__":
    main(queries=get_area_queries("llm"))
