"""Entry point for ``python -m haysift JOB ...``."""

from haysift.cli import main

if __name__ == "__main__":
    main()
