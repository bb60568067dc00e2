from reelwright.cli import main
from reelwright.llm import queries

main(jobs={name: getattr(queries, name) for name in queries.__all__})
