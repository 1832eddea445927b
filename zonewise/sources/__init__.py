"""Reading the trip tables, writing and reading reports, parsing raw trip CSV
lines and keeping committed, re-runnable table versions."""
