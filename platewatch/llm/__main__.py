"""Run a corpus job from the command line: ``python -m platewatch.llm JOB SOURCE [options]``."""

from platewatch import cli
from platewatch.llm import queries
from platewatch.plans.catalog import jobs

cli.main(offered=jobs([queries]))
