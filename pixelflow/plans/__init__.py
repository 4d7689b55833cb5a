"""End-to-end jobs and the named reports over a folder of tables."""
