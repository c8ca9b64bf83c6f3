"""Column expressions shared by the operators (all JVM-side except `norm_token`)."""
