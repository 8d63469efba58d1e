"""Column-expression helpers shared by the operators (JSON values, bot logins, hours)."""
