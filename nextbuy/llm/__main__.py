"""Run a corpus job by name: ``python -m nextbuy.llm --help``."""

from nextbuy.cli import main
from nextbuy.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
