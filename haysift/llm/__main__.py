"""Command-line entry point for corpus jobs: ``python -m haysift.llm``."""

from haysift.cli import main
from haysift.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
