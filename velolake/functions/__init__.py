"""Column expressions. All are built in, and none depends on ANSI mode or the session's zone."""
