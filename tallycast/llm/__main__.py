"""Command line: ``python -m tallycast.llm simhash_groups --data-dir corpus --result-dir reports``."""

from tallycast.jobs import main
from tallycast.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
