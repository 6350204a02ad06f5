"""CLI entry point for the corpus queries: `python -m tillstream.llm COMMAND --help`."""

from tillstream import llm
from tillstream.cli import main

if __name__ == "__main__":
    main(package=llm)
