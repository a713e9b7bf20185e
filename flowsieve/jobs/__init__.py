"""End-to-end tree and regression jobs, from text files to reports, plus model comparison."""
