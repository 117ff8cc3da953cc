"""Reading and writing: files, JDBC databases and the warehouse catalog."""
