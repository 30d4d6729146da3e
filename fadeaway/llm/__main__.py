from fadeaway.cli import main
from fadeaway.jobs.catalog import get_module_jobs
from fadeaway.llm import queries

main(offered=get_module_jobs(queries))
