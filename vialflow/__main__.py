"""Command-line entry point."""

from vialflow.cli import main

if __name__ == "__main__":
    main()
