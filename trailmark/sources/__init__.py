"""Table reads with declared schemas, landed-file decoders and table sinks."""
