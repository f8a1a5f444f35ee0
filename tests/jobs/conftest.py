import pytest

from tests.support.sources import records, write_source

CODE_LISTS = records(
    "code_id kind name initials",
    (1, "country", "Norte", "NA"),
    (2, "plan", "Seed"),
    (3, "channel", "chat_web"),
    (4, "channel", "whatsapp"),
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given rows, with lookup codes for one country, one plan and two channels."""

    def run_job(job, **tables):
        return job(
            spark, write_source(tmp_path / "source", code_lists=CODE_LISTS, **tables)
        )

    return run_job
