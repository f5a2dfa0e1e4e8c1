import pytest

from tickloom.llm import cli

COMMANDS = [
    "extract-html {pages} --min-pages 2",
    "format-chats {conversations}",
    "filter-quality {documents} {labels} --min-score 0.5",
    "dedup-exact {documents}",
    "dedup-near {documents} --max-distance 0",
    "dedup-lines {documents} --max-edits 0",
    "decontaminate {documents} {benchmark}",
    "cut-benchmark {documents} {benchmark}",
    "redact-secrets {documents}",
    "score {documents} {documents}",
    'mix {documents} --token-share 0.2 --targets {{"lang":{{"en":1}}}}',
]


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.split()[0])
def test_command_writes_output(spark, tiny_archive, tmp_path, monkeypatch, command):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    table_names = ("pages", "conversations", "documents", "labels", "benchmark")
    table_paths = {name: f"{tiny_archive}/{name}.parquet" for name in table_names}
    output_path = str(tmp_path / "out")
    cli.main([*(arg.format(**table_paths) for arg in command.split()), output_path])
    assert not spark.read.parquet(output_path).isEmpty()


def test_dedup_lines_output_can_be_mixed_by_topic_column(
    spark, tiny_archive, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    deduped_path = str(tmp_path / "lines")
    mixed_path = str(tmp_path / "mixed")
    cli.main(
        [
            "dedup-lines",
            f"{tiny_archive}/documents.parquet",
            "--max-edits",
            "0",
            deduped_path,
        ]
    )
    cli.main(
        [
            "mix",
            deduped_path,
            "--topic-column",
            "lang",
            "--targets",
            '{"topic": {"de": 1}}',
            mixed_path,
        ]
    )
    assert {row.lang for row in spark.read.parquet(mixed_path).collect()} == {"de"}
