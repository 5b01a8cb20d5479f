"""Jobs that parse raw text into tables: lines, logs, URLs, CSV and JSON."""
