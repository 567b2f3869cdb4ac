from tallyward import catalog
from tallyward.cli import main

main(jobs=catalog.get_package_jobs("llm"))
