SELECT a.src, a.dst, a.weight + b.weight AS weight
FROM $message_links a
JOIN $message_links b ON a.src = b.dst AND a.dst = b.src
