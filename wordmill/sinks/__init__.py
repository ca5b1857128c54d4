"""Writers: key/value text lines, SequenceFiles and the discarding sink."""
