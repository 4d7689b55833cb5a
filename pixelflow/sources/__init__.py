"""Reading and writing the stored tables and the exports they come from."""
