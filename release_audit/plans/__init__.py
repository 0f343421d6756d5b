"""Plans: releases assembled from tables, the end-to-end audit, comparison runs and jobs."""
