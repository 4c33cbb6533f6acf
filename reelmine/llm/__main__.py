"""Run one corpus operator: `python -m reelmine.llm --help`."""

from reelmine.llm.cli import main

if __name__ == "__main__":
    main()
