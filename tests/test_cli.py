"""End-to-end tests for the CLI commands, run in typical workflow order."""

import json

import pytest

from cardiolake.catalog import get_all_queries
from cardiolake.cli.main import main
from cardiolake.schema import FIELDS
from tests.awkward import HEADER
from tests.support import json_lines, read_table_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, **options):
        flags = (
            part
            for name, value in options.items()
            for part in (f"--{name.replace('_', '-')}", str(value))
        )
        main([*args, *flags])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.fixture(scope="module")
def records(tiny_dir):
    return [
        row
        for row in read_table_rows(tiny_dir, "study_records")
        if None not in row.values()
    ]


@pytest.fixture(scope="module")
def delivery(tmp_path_factory, records):
    path = tmp_path_factory.mktemp("delivery") / "ward.csv"
    lines = (",".join(str(row[name]) for name in FIELDS) for row in records)
    path.write_text("\n".join([HEADER, "not,a,record", *lines]), encoding="utf-8")
    return path


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory, delivery):
    path = tmp_path_factory.mktemp("home")
    main(["process", "--csv", str(delivery), "--home", str(path)])
    return path


@pytest.fixture(scope="module")
def store(home):
    return home / "stored_predictions.parquet"


@pytest.fixture(scope="module")
def topic(home):
    return home / "record_messages.parquet"


def test_end_to_end_pipeline_from_csv_to_explained_alerts(
    run, spark, tiny_dir, delivery, records, tmp_path
):
    topic, model, store, rejects = (
        tmp_path / name for name in ("topic", "model", "store", "rejects")
    )
    (metrics,) = run("train", csv=delivery, model=model, metrics=tmp_path / "metrics")
    assert json_lines(tmp_path / "metrics")[0]["auc_roc"] == metrics["auc_roc"] > 0.7

    assert run("publish", csv=delivery, topic=topic, rejects=rejects) == [
        {"published": len(records), "rejected": 1}
    ]
    (reject,) = spark.read.parquet(str(rejects)).collect()
    assert (reject.line_no, reject.line_text) == (2, "not,a,record")
    assert reject.file_path.endswith("/ward.csv")

    run("score", topic=topic, model=model, store=store, progress=tmp_path / "progress")
    (stats,) = run("stats", store=store)
    assert stats["total_pacientes"] == len(records)
    assert (
        len(run("explain", store=store, model=model))
        == stats["distribucion_riesgo"]["riesgo"]
    )
    run("rescore", store=store, model=model, target=tmp_path / "rescored")
    assert spark.read.parquet(str(tmp_path / "rescored")).select(
        "changed"
    ).distinct().collect() == [(False,)]

    study = f"{tiny_dir}/study_records.parquet"
    model_comparison = run(
        "retrain", study=study, store=store, model=model, metrics=tmp_path / "metrics"
    )
    (serving,) = (row for row in model_comparison if row["serving"])
    assert json_lines(tmp_path / "metrics")[0]["auc_roc"] == round(
        serving["auc_roc"], 4
    )


def test_train_with_inferred_types_accepts_fractional_ages(run, records, tmp_path):
    lines = (
        ",".join(
            str(row[name] + 0.5 if name == "age" else row[name]) for name in FIELDS
        )
        for row in records
    )
    (tmp_path / "study.csv").write_text("\n".join([HEADER, *lines]), encoding="utf-8")
    output_paths = {name: tmp_path / name for name in ("model", "metrics")}
    (metrics,) = run(
        "train",
        "--infer-types",
        csv=tmp_path / "study.csv",
        classifier="logistic",
        **output_paths,
    )
    assert metrics["usable_rows"] == sum(
        row["heart_disease"] in (0, 1) for row in records
    )


def test_report_commands_on_processed_batch(run, home, store, records, tmp_path):
    diseased_women = [
        row for row in records if row["heart_disease"] == 1 and row["sex"] == "F"
    ]
    assert run("patients", store=store, risk="alto", sex="f", limit=9999)[0][
        "total"
    ] == len(diseased_women)
    assert len(run("predictions", store=store, limit=3)[0]["predicciones"]) == 3
    assert run("risk-summary", store=store)[0]["alertas_activas"] == 20
    assert len(run("cohort", min_age=50, max_age=59, store=store)) == sum(
        50 <= row["age"] <= 59 for row in records
    )
    assert run("quality", store=store, metrics=tmp_path / "metrics")[0]["accuracy"] == 1
    assert sum(
        row["documents"] for row in run("job", "risk_distribution", data=home)
    ) == len(records)


def test_builds_derived_tables_from_store(run, spark, store, records, tmp_path):
    for command in ("compact", "export", "dashboard"):
        run(command, store=store, target=tmp_path / command)
    assert sum(
        row.copies for row in spark.read.parquet(str(tmp_path / "compact")).collect()
    ) == len(records)
    assert len(json_lines(tmp_path / "export")) == len(records)
    assert len(list((tmp_path / "dashboard").iterdir())) == 4
    run("dashboard", store=store, target=tmp_path / "dashboard", sex="f", min_age=60)
    distribution = spark.read.parquet(
        str(tmp_path / "dashboard/distribution")
    ).collect()
    assert sum(row.documents for row in distribution) == sum(
        row["sex"] == "F" and row["age"] >= 60 for row in records
    )

    run("merge-latest", increment=store, name="first", table=tmp_path / "latest")
    run("show", "latest", table=tmp_path / "latest", output=tmp_path / "shown")
    assert sum(
        row.times_scored
        for row in spark.read.parquet(str(tmp_path / "shown")).collect()
    ) == len(records)
    assert run("superseded", "latest", table=tmp_path / "latest") == []


def test_consistent_store_needs_no_repair(run, topic, store, records, tmp_path):
    (report,) = run(
        "repair",
        messages=topic,
        store=store,
        model=tmp_path / "model",
        repaired=tmp_path / "repaired",
    )
    assert (report["messages"], report["lost"], report["doubled"]) == (
        len(records),
        0,
        0,
    )


def test_streaming_commands_consume_store_and_upstream_output(
    run, spark, topic, store, records, tmp_path
):
    run(
        "watch-store",
        store=store,
        tables=tmp_path / "live",
        progress=tmp_path / "watching",
    )
    assert sum(
        row["documents"] for row in run("show", "stats", table=tmp_path / "live/stats")
    ) == len(records)

    run(
        "archive",
        topic=topic,
        table=tmp_path / "archive",
        progress=tmp_path / "archiving",
    )
    run(
        "drop-resends",
        topic=tmp_path / "archive",
        table=tmp_path / "once",
        progress=tmp_path / "dropping",
    )
    run(
        "watch-topic",
        topic=tmp_path / "once",
        tables=tmp_path / "live",
        progress=tmp_path / "watching",
    )
    run("sort-messages", messages=tmp_path / "live/late", target=tmp_path / "sorted")
    distinct_records = {tuple(map(row.get, FIELDS)) for row in records}
    assert spark.read.parquet(str(tmp_path / "sorted/verdict=complete")).count() == len(
        distinct_records
    )


def test_text_commands(run, spark, tiny_dir, tmp_path):
    texts, stop_words = (
        f"{tiny_dir}/{name}.parquet" for name in ("sentiment_texts", "stop_words")
    )
    metrics = run(
        "evaluate-text",
        texts=texts,
        stop_words=stop_words,
        metrics=tmp_path / "metrics",
    )
    assert metrics == json_lines(tmp_path / "metrics")
    run("train-text", texts=texts, model=tmp_path / "model")
    run(
        "classify-texts",
        texts=texts,
        model=tmp_path / "model",
        table=tmp_path / "out",
        progress=tmp_path / "progress",
    )
    text_ids = {row["text_id"] for row in read_table_rows(tiny_dir, "sentiment_texts")}
    assert spark.read.parquet(str(tmp_path / "out")).filter(
        "predicted IS NOT NULL"
    ).count() == len(text_ids)


def test_command_refuses_to_overwrite_its_input(run, store):
    with pytest.raises(
        SystemExit, match="--target is replaced, so it must lie apart from --store"
    ):
        run("compact", store=store, target=store / "batch_id=0")


def test_invalid_limit_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["patients", "--store", "anywhere", "--limit", "0"])
    assert "--limit" in capsys.readouterr().err


def test_jobs_lists_every_query_with_its_docstring(capsys):
    main(["jobs"])
    listed = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert listed == {name: query.__doc__ for name, query in get_all_queries().items()}
