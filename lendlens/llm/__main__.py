"""Entry point for ``python -m lendlens.llm``: run one corpus query on a directory of tables."""

from lendlens.cli import main
from lendlens.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
