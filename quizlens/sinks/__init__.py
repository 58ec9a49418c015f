"""Writers: report CSV and text files, and atomically published tables."""
