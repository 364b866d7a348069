SELECT row_pos, valid_rewarded, valid_unrewarded, is_business_logic_valid FROM validated
