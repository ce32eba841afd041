"""End-to-end test of running a corpus report from the command line."""

from shoptrail.llm import __main__ as command_line
from tests.llm.corpora import documents


def test_saves_report_to_output_path(session, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _: session)
    docs_df = documents(session, [(1, "Released under the MIT License.")])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    output_path = str(tmp_path / "out")
    command_line.main(
        ["document_licenses", "--source", str(tmp_path), "--save", output_path]
    )
    assert session.read.parquet(output_path).select("doc_id", "licenses").collect() == [
        (1, ["MIT"])
    ]
