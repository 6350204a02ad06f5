"""CLI entry point. This file can also be passed to spark-submit."""

from tillstream.cli import main

if __name__ == "__main__":
    main()
