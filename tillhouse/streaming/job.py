"""Base class for streaming jobs, which either run until stopped or process the available data and exit."""

from abc import ABC, abstractmethod

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamingJob(ABC):
    """Streams data into a table. The checkpoint is stored in the table's folder to keep the two together."""

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream writer with its sink and checkpoint location configured."""

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Poll for new files at the given trigger interval until the returned query is stopped."""
        return self._start(processingTime=every)

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        return self.writer().trigger(**trigger).start()
