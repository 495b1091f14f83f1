"""Entry point for ``python -m rarelab.llm``, with one subcommand per corpus job."""

from rarelab.cli import build_parser, get_module_jobs, main
from rarelab.llm import jobs

if __name__ == "__main__":
    main(
        parser=build_parser(
            get_module_jobs(jobs),
            "rarelab.llm",
            "Training data for language models on Spark.",
        )
    )
