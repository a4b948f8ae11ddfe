"""Jobs: each a function of a session and a folder of stored tables, plus options."""
