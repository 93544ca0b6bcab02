SELECT * RENAME (type AS room_type) FROM rooms
