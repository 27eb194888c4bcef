from clickloom import cli
from clickloom.llm import jobs

cli.main(modules=[jobs])
