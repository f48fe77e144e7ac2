"""Raw event files: unvalidated rows of ``seq, folder, file_name, landed_at, body``."""
