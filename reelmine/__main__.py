"""CLI entry point: `python -m reelmine --help`."""

from reelmine.cli import main

if __name__ == "__main__":
    main()
