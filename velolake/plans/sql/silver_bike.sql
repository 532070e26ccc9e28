SELECT * FROM flat_backlog
