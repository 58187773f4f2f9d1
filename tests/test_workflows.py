import pytest

from orderlake import cli
from orderlake.plans import workflows
from orderlake.plans.tasks import Stopped, Task, run_tasks
from orderlake.queries import retrieval, tickets
from orderlake.queries.workflows import assistant_workflow_restart
from orderlake.schemas import CUSTOMER
from orderlake.sources.lake import Lake
from orderlake.streaming.replay import FileBackedTopic
from tests.compare import run_sql
from tests.rows import (
    NOON,
    make_call,
    make_calls_df,
    noon_plus,
    messages,
    make_order_json,
    table,
    values,
)


def test_failed_task_blocks_only_downstream_tasks(spark, tmp_path):
    completed_tasks, failing_tasks = [], {"gold"}

    def make_task(name, *dependencies):
        def run():
            if name in failing_tasks:
                raise OSError(name)
            completed_tasks.append(name)

        return name, Task(run, dependencies)

    tasks = dict(
        [
            make_task("report", "gold", "other"),
            make_task("gold", "silver"),
            make_task("other", "silver"),
            make_task("silver"),
        ]
    )
    with pytest.raises(OSError, match="gold"):
        run_tasks(spark, tasks, str(tmp_path))
    assert completed_tasks == ["silver", "other"]
    failing_tasks.clear()
    run_tasks(spark, tasks, str(tmp_path))
    assert completed_tasks == ["silver", "other", "gold", "report"]


def test_order_workflow_resumes_after_failure_then_runs_incrementally(
    spark, lake, monkeypatch
):
    topic = FileBackedTopic(messages(spark))
    topic.deliver(
        messages(
            spark,
            make_order_json("A"),
            make_order_json("A"),
            make_order_json("B", quantity=0),
        )
    )
    inputs = (lake, topic.stream(), table(spark, CUSTOMER, []))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(lake.customer_ltv, "overwrite", lambda df: 1 / 0)
        workflows.run_order_workflow(*inputs, NOON)
    assert lake.enriched_orders.exists() and not lake.dq_reports.exists()

    def run_and_get_row_counts(run_at):
        row_counts = dict(workflows.run_order_workflow(*inputs, run_at).collect())
        return [
            row_counts[name]
            for name in ("bronze", "silver", "customer_ltv", "dq_reports")
        ]

    assert run_and_get_row_counts(NOON) == [3, 2, 1, 1]
    topic.deliver(
        messages(
            spark, make_order_json("C", customer_id="C2"), received_at=noon_plus(days=1)
        )
    )
    assert run_and_get_row_counts(noon_plus(days=1)) == [4, 3, 2, 2]


def test_malformed_message_after_clean_run_does_not_block_workflow(spark, lake):
    topic = FileBackedTopic(messages(spark))
    for n, bodies in enumerate(
        [[make_order_json("A")], ["{", make_order_json("B")], [make_order_json("C")]]
    ):
        topic.deliver(messages(spark, *bodies, received_at=noon_plus(days=n)))
        workflows.run_order_workflow(
            lake, topic.stream(), table(spark, CUSTOMER, []), noon_plus(days=n)
        )
    assert values(lake.view("silver.orders"), "order_id") == ["A", "B", "C"]
    assert values(lake.rejected_orders.read(), "order_id") == ["UNKNOWN"]


def test_model_call_files_are_audited_exactly_once_across_runs(spark, tmp_path):
    for name in ("kb_documents", "kb_passages", "eval_questions", "support_tickets"):
        (tmp_path / f"{name}.parquet").mkdir()
    options = [
        f"--root={tmp_path}/lake",
        f"--data-dir={tmp_path}",
        "--only=model_audit_log",
    ]
    for n in (1, 2):
        make_calls_df(spark, make_call(n)).write.mode("append").parquet(
            f"{tmp_path}/model_calls.parquet"
        )
        cli.main(["assistant-workflow", *options, f"--run-at=2024-03-0{n}"])
    assert values(
        Lake(spark, f"{tmp_path}/lake").model_audit_log.read(), "request_id"
    ) == [1, 2]


def test_single_task_can_stop_between_loads_and_resume(spark, lake):
    loads = {
        "first": make_calls_df(spark, make_call(1)),
        "second": make_calls_df(spark, make_call(2)),
    }
    workflow_args = (
        lake,
        workflows.AssistantInputs(None, None, None, None, loads),
        NOON,
        "model_audit_log",
    )
    with pytest.raises(Stopped):
        workflows.run_assistant_workflow(
            *workflow_args, should_stop=lake.model_audit_log.exists
        )
    assert values(lake.model_audit_log.read(), "request_id") == [1]
    assert dict(workflows.run_assistant_workflow(*workflow_args).collect()) == {
        "model_audit_log": 2
    }


def test_assistant_workflow_restarts_without_data_loss_or_duplicates(
    spark, small_data_dir
):
    def count_rows(sql):
        return run_sql(sql, small_data_dir).num_rows

    authored_chunk_count = retrieval.chunk_documents(spark, small_data_dir).count()
    assert dict(assistant_workflow_restart(spark, small_data_dir).collect()) == {
        "document_chunks": authored_chunk_count
        + count_rows(retrieval.SUMMARY_DOCUMENTS_SQL),
        "passage_index": count_rows(
            f"FROM kb_passages WHERE {retrieval.USABLE_VECTOR_SQL}"
        ),
        "evaluation_dataset": count_rows("FROM eval_questions"),
        "dq_reports": 1,
        "ticket_pairs": count_rows(tickets.INSTRUCTION_PAIRS_SQL),
        "model_audit_log": count_rows("FROM model_calls"),
    }


def test_cli_sales_chain_is_idempotent(spark, tmp_path):
    (tmp_path / "orders_batch_1.jsonl").write_text(
        f"{make_order_json('A')}\n{make_order_json('B')}\n"
    )
    table(spark, CUSTOMER, [{"customer_id": "C1", "customer_name": "N"}]).write.parquet(
        f"{tmp_path}/c"
    )
    lake_options = [f"--root={tmp_path}/lake", "--namespace=command_line"]
    for run_name in ("first", "second"):
        input_options = [f"--landing={tmp_path}", f"--customers={tmp_path}/c"]
        cli.main(
            [
                "sales-chain",
                *lake_options,
                *input_options,
                f"--output={tmp_path}/{run_name}",
            ]
        )
        assert tuple(spark.read.parquet(f"{tmp_path}/{run_name}").first()) == (
            2,
            2,
            4,
            2,
            100.0,
            20.0,
            2,
        )

    cli.main(
        ["quality-report", *lake_options, "--run-at=2024-03-01T12:00", "--sample=10"]
    )
    reports_df = Lake(spark, f"{tmp_path}/lake").dq_reports.read()
    assert values(reports_df, "run_timestamp", "dq_score") == [(NOON, 100.0)]


def test_cli_live_updates_revenue_and_ingest_health(spark, tmp_path):
    messages(spark, make_order_json("A"), make_order_json("B")).write.parquet(
        f"{tmp_path}/messages"
    )
    cli.main(
        [
            "live",
            f"--root={tmp_path}",
            f"--messages={tmp_path}/messages",
            "--interval=once",
        ]
    )
    lake = Lake(spark, str(tmp_path))
    assert values(lake.daily_revenue.read(), "revenue") == [20.0]
    assert values(lake.ingest_health.read(), "input_rows") == [2]


def test_cli_lists_queries_and_rejects_unknown_query(capsys):
    cli.main(["queries"])
    assert "gold_daily_revenue" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["query", "silver_orders", "--data-dir=anywhere"])
