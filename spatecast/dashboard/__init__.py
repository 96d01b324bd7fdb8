"""Dashboard documents, figures and pages, rendered by Spark. The pages need no scripts or network access."""
