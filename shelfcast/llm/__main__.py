"""Run a corpus job: ``python -m shelfcast.llm <job> <data folder> [options]``."""

from shelfcast.cli import main
from shelfcast.llm import jobs

if __name__ == "__main__":
    main(offered={name: getattr(jobs, name) for name in jobs.__all__})
