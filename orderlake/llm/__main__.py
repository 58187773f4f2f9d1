"""Entry point for ``python -m orderlake.llm``, the CLI for the corpus operators."""

from orderlake.llm.cli import main

main()
