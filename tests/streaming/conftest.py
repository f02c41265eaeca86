import pytest
from pyspark.errors import StreamingQueryException

from millrace.streaming.sinks import StreamSink


@pytest.fixture
def sink(lake):
    return StreamSink(lake.bronze, "t", lake.progress_root)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a helper that runs a load and fails it after the first micro-batch is written, before the checkpoint commit."""
    original_process_available = StreamSink.process_available

    def failing_process_available(self, stream, process, **options):
        def process_then_fail(batch_df, batch_id):
            process(batch_df, batch_id)
            raise RuntimeError("stopped for the test")

        original_process_available(self, stream, process_then_fail, **options)

    def run_with_failure(load):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(StreamSink, "process_available", failing_process_available)
            load()

    return run_with_failure
