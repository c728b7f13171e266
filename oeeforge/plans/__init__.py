"""Jobs and report entry points that read the landing tables from a folder."""
