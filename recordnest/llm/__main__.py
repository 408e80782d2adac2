"""Run a corpus job or query from the command line."""

from recordnest.cli import main
from recordnest.llm import jobs, queries

if __name__ == "__main__":
    main(modules=[jobs, queries])
