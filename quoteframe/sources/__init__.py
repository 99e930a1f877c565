"""Table readers and writers, landed-file readers and the live quote source."""
