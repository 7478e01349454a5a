"""Entry point for ``python -m epizone.llm JOB DATA_DIR [options]``."""

import inspect

from epizone.cli import main
from epizone.llm import queries

if __name__ == "__main__":
    main(jobs=dict(inspect.getmembers(queries, inspect.isfunction)))
