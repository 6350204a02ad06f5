"""Output sinks: the console, and Parquet tables that tolerate restarts and replays."""
