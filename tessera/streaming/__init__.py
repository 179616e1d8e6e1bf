"""Structured Streaming jobs: continuous upsert of post exports, running
accuracy over scoring rows, and incremental X-ray ingest. Each keeps its
progress in a checkpoint folder and writes its outputs so that a restarted
or replayed micro-batch changes nothing."""
