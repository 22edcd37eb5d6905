"""The corpus reports as commands: `python -m chatbazaar.llm <report> <corpus folder>`."""

from chatbazaar.cli import main
from chatbazaar.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
