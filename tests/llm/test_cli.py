import inspect
import re

import pytest
from pyspark.errors import AnalysisException

from orderlake.llm import cli
from tests.llm import corpora

REQUIRED_ARGS = {
    "decontaminate": ["--benchmark", "items"],
    "pack": ["--tokenizer", "file", "--end-id", "2", "--pad-id", "0"],
}


def test_job_signatures_match_subcommand_options():
    parser = cli._build_parser()
    commands = re.findall(r"^    ([a-z-]+)", parser.format_help(), re.MULTILINE)
    assert len(commands) == 12
    for command in commands:
        arguments = [
            command,
            "--input",
            "a",
            "--output",
            "b",
            *REQUIRED_ARGS.get(command, []),
        ]
        options = vars(parser.parse_args(arguments))
        job, job_input, _ = (options.pop(key) for key in ("job", "input", "output"))
        inspect.signature(job).bind(job_input, **options)


def test_jobs_run_end_to_end_and_reject_existing_output_path(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_job(job, source, target, *extra_args):
        cli.main(
            [
                job,
                "--input",
                f"{tmp_path}/{source}",
                "--output",
                f"{tmp_path}/{target}",
                *extra_args,
            ]
        )
        return spark.read.parquet(f"{tmp_path}/{target}").first()

    # The email address is synthetic.
    pages = spark.createDataFrame(
        [(1, "<p>Mail <b>jo@example.org")], "doc_id long, html string"
    )
    pages.write.parquet(f"{tmp_path}/pages")
    assert run_job("extract-text", "pages", "texts").text == "Mail jo@example.org"
    assert run_job("redact", "texts", "clean").text == "Mail [EMAIL]"
    tokenizer_args = ["--tokenizer", corpora.get_vocabulary_path("byte_bpe_50k.json")]
    packing_args = ["--end-id", "50256", "--pad-id", "0", "--capacity", "64"]
    sequence = run_job("pack", "clean", "packed", *tokenizer_args, *packing_args)
    assert memoryview(sequence.ids).cast("I")[sequence.n_tokens - 1] == 50256
    with pytest.raises(AnalysisException, match="already exists"):
        run_job("redact", "texts", "pages")
