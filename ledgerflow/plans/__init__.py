"""Jobs: compositions of sources, operators and sinks, each runnable over a folder of tables."""
