"""Entry point for ``python -m epizone`` and for ``spark-submit``."""

from epizone.cli import main

if __name__ == "__main__":
    main()
