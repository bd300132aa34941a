"""Table scans, stream-capture decoding, frame export and paging."""
