SELECT * FROM typed_log
