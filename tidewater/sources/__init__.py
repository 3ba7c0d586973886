"""Sources: explicit schemas for the raw inputs, table readers, text readers and stream readers."""
