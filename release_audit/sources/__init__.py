"""Sources: releases stored as file lines in tables, and releases stored as CSV files."""
