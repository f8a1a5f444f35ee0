FROM chat WHERE channel IN ('chat_web', 'whatsapp')
